"""Training-data preparation: filters, near-duplicate joins, mixing and token output.

Each module holds one operator on a table of documents; ``jobs`` applies them
to the tables of a data folder.
"""
