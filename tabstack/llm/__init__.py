"""Operators that prepare a text corpus for training language models.

They share these conventions:

* Column names are passed as arguments. All other columns pass through unchanged, except that an
  output column replaces an input column of the same name.
* Texts are processed in full, and an empty input produces an empty result with the usual schema.
* Results are deterministic and independent of row order, so a retried task produces the same rows.

The rest of tabstack does not depend on this subpackage.
"""
