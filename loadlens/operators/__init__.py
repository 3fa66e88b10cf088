"""DataFrame transformations, independent of storage paths and chainable with ``DataFrame.transform``.

Inputs are named by processing stage:

* *raw*: logger lines with unparsed string fields (see `cleaning`);
* *feed*: typed rows as ingested, including invalid rows and duplicates;
* *readings*: feed rows with a timestamp and a finite power value (see `readings`).
"""
