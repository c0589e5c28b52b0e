"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its operators read documents as rows with
`doc_id` and `text` columns, and web pages as rows with `page_id`, `url` and `html` columns. Other
columns never affect the result. Output columns overwrite existing columns of the same name.
"""
