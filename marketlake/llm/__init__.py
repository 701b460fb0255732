"""Operations on text corpora: tokenization, near-duplicates, search, filters and archives."""
