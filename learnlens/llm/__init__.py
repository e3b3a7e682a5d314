"""Jobs that clean, deduplicate, filter and tokenize text corpora for language models.

Each module holds one operator: a function from DataFrame to DataFrame with its
parameters. ``queries`` applies them with production settings to the tables of a
data folder.
"""
