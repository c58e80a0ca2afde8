"""Predefined corpus jobs over a directory of Parquet tables. Each takes (spark, data_dir).

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Jobs that can be expressed in
DuckDB are followed by the equivalent SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, regexp_replace, sha2, trim

from txwatch.llm import (
    bpe,
    packing,
    quality,
    repeated_passages,
    search,
    url_filter,
    warc,
)
from txwatch.llm.frames import settle, text_of
from txwatch.llm.jaccard_join import JaccardJoin
from txwatch.storage.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# Allow and block rules for specific sites and sections.
SITE_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)
# Fallback blocklist for all other sites: gambling and adult hosts, logins and shopping carts.
GENERAL_RULES = (
    "block *casino*",
    "block *porn*",
    "block xxx",
    "block */wp-admin/",
    "block */wp-login.php",
    "block */cart/",
    "block */*/cart/",
)

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_UNESCAPED_SQL = f"""array_to_string(list_transform(
    regexp_extract_all({{}}, '(?s){url_filter.UNRESERVED_ESCAPE_PATTERN}|.'),
    lambda part: if(length(part) = 3, url_decode(part), part)), '')"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by fixed-point inner product."""
    quantize_sql = "if(abs(double(x)) < double('inf'), floor(256 * double(x)), NULL)"
    vectors = table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_sql}) AS embedding"
    )
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c ON q.place = c.place AND q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0 GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def classify_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Classify documents by quality, using `source` as the host and `lang` as the path."""
    labels = table(docs.sparkSession, data_dir, "labels")
    return quality.classify(docs, labels, host="source", path="lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, given its text and site, and its `keep` flag."""
    return classify_documents(table(spark, data_dir, "documents"), data_dir)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, deduplicating payloads, and list the records read back.

    Archives are written to `output_dir`, which must be new, or to scratch space by default.
    """
    output_dir = output_dir or f"{scratch_folder(spark)}/archives"
    pages = table(spark, data_dir, "pages").selectExpr(
        "page_id", "url", "binary(html) AS payload"
    )
    warc.write_archives(pages, output_dir)
    records = warc.read_archives(spark, output_dir).select(
        *("page_id", "record_id", "record_type", "refers_to", "segments", "problem"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1("payload").alias("payload_digest"),
    )
    resolved = warc.resolve_revisits(
        settle(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "segments",
        "problem",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL.

    Site rules match the raw URL, and general rules match the canonicalized URL.
    """
    verdicts = url_filter.apply_url_rules(
        table(spark, data_dir, "pages"),
        [url_filter.Rule.parse(line) for line in SITE_RULES],
        fallback=[url_filter.Rule.parse(line) for line in GENERAL_RULES],
        as_written=True,
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "fallback_rule"
    )


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
           {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), unescaped AS (
    SELECT *, {_LOWER_SQL.format(_UNESCAPED_SQL.format("host"))} AS authority,
           string_split({_UNESCAPED_SQL.format("path")}, '/') AS steps
    FROM urls
), canonical AS (
    SELECT *, rtrim(regexp_replace(authority, '^.*@|:[0-9]*$', '', 'gs'), '.') AS canonical_host,
           list_reduce(steps, lambda so_far, step: CASE
               WHEN step = '..' THEN regexp_replace(so_far, '/[^/]*$', '')
               WHEN step IN ('', '.') THEN so_far ELSE so_far || '/' || step END
           ) || if(steps[-1] IN ('', '.', '..'), '/', '') AS canonical_path
    FROM unescaped
), lines AS (
    SELECT unnest(lines) AS line, generate_subscripts(lines, 1) AS place, is_fallback
    FROM (VALUES ({list(SITE_RULES)}, false), ({list(GENERAL_RULES)}, true)) t(lines, is_fallback)
), rules AS (
    SELECT *, split_part(line, ' ', 1) AS verdict, split_part(line, ' ', 2) AS name FROM lines
)
SELECT page_id, host, path, if(is_fallback, NULL, name) AS rule,
       coalesce(rules.verdict, 'allow') AS verdict, if(is_fallback, name, NULL) AS fallback_rule
FROM canonical LEFT JOIN rules
    ON ('.' || if(is_fallback, canonical_host, host)) GLOB ('*.' || split_part(name, '/', 1))
    AND if(is_fallback, canonical_path, path) GLOB (regexp_extract(name, '/.*') || '*')
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY is_fallback, length(name) DESC, rules.verdict DESC, place) = 1
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that appear in earlier documents.

    Returns each document's original and removed word counts and a digest of the remaining text.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(regexp_replace(text_of("text"), r"[\x20\x09-\x0D]+", " "))
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL.format("coalesce(text, '')")} AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat
    FROM windows
), kept AS (
    SELECT * FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
), rest AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (doc_id)
"""


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, each with a CRC32 checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, WORD_TOKENIZER, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    chunks = chunk_documents(table(spark, data_dir, "documents"))
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin(table(spark, data_dir, "documents")).components()


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 75 * (x.n_shingles + y.n_shingles - n_shared)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, BYTE_TOKENIZER).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )
