"""Operations on text corpora: deduplication, decontamination, tokens, search, scoring and filters."""
