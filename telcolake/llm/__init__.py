"""Operations for preparing text and vector corpora at scale."""
