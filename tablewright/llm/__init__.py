"""Text preprocessing for language-model training: extraction, filtering, deduplication, encoding and storage.

Operators take DataFrames, read only their documented columns and ignore all others, regardless of
name. Unless its docstring says otherwise, an operator

- treats null text as an empty string and never truncates its input;
- returns one row per input row, including duplicate rows and rows with a null `doc_id`;
- returns an empty DataFrame with its usual schema for empty input.

Filter results include `doc_id` and `text_hash`, which `documents.without` uses to match them to input rows.
Nothing else in the library imports this package.
"""
