"""Operations for preparing language-model training data.

Each module holds one operation on tables of documents or conversations. They use the
shared helpers of this package and Spark; nothing else in the library depends on them.
"""
