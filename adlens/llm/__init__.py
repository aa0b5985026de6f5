"""Operations for preparing language-model training text at corpus scale.

Operators take a table of documents and keep its other columns.  Names that
begin with an underscore are theirs for intermediate columns.
"""
