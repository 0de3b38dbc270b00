"""Text corpus preprocessing for language model training.

Operators take DataFrames with conventional column names, such as `doc_id` and `text`. Any other
column is passed through or ignored, regardless of its name, and an output column overwrites an
input column of the same name. Nothing else in the library depends on this subpackage.
"""
