"""Operations on text corpora for language-model training data.

Every module holds one operation on a table of documents (``doc_id``, ``text``)
and can be used alone; ``queries`` applies each to a folder of tables.
"""
