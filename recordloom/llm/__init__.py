"""Operators that prepare text corpora for language model training.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

* They read only the specified columns, so other input columns can have any name.
* `carry` lists the input columns to pass through to the output. A result column overwrites a
  passthrough column of the same name.
* Every input row produces its own result, including duplicate rows and rows with null ids.
* Null text is treated as an empty string, and empty input produces empty output.
"""
