"""Operations of a training-data pipeline: deduplication, filtering, extraction, tokenization."""
