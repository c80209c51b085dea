"""Text corpus preprocessing for language model training.

Operators take a `documents` DataFrame with a `text` column. Cross-document operators also require an integer
`doc_id`. Most return every input row with an added struct column, named by `into`, which overwrites any existing
column of that name. Other columns pass through unchanged regardless of their names. Null text is treated as empty.

Spark handles partitioning, shuffles and joins. Each task processes texts with NumPy in batches of a few megabytes,
so its memory usage depends on its longest text rather than on the corpus size.
"""
