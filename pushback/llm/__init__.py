"""Text corpus preparation for language models: filtering, deduplication, scanning, tokenization, sharding and search.

Document operators take a DataFrame with a string column `text`, plus `doc_id` if they need to identify documents.
Unless an operator states otherwise:

- each row is a separate document, even if its id is null or duplicated;
- null text is treated as empty, and long texts are never truncated;
- other columns pass through unchanged, except that an output column replaces any input column with the same name;
- an empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
