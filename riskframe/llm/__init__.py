"""Operations for preparing text corpora: de-duplication, filtering, mixing and sharding."""
