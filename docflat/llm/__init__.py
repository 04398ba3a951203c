"""Operations for preparing language-model training data: text extraction, filtering,
near-duplicate removal, tokenisation and packing."""
