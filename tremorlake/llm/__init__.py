"""Operators that prepare a text corpus for training language models.

They accept documents (an integer `doc_id` and `text`) or conversations (see `conversations`), and
ignore other columns unless documented otherwise. Spark handles partitioning and shuffling; each
task uses column expressions, NumPy and Arrow. Nothing else in the library depends on this
package.
"""
