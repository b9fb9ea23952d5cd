"""Operators that prepare training data for language models: selection, search,
near-duplicate links, chat formatting, packing, token files, page text, language labels
and subword encoding. Nothing else in the library depends on this subpackage."""
