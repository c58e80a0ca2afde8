"""Data sources: the Kafka payment topic, watchlist files and archived tables."""
