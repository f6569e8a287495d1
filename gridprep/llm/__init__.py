"""Text preprocessing for language-model training: filtering, deduplication, scoring and encoding.

Operators take a DataFrame with a string `text` column and, if they compare documents, an integer
`doc_id` column. Unless its docstring says otherwise, an operator

- returns one row per input row, including duplicates, and no rows for empty input;
- preserves other input columns of any type, overwriting those that share a name with an output;
- treats null text as an empty string, and never truncates the input text.

Nothing else in the library depends on this subpackage.
"""
