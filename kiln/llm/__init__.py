"""Jobs that turn raw documents, pages and conversations into training data.

Each module holds one operator with a general interface and, at its end, the
job that applies it to a folder of tables.
"""
