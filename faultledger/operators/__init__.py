"""DataFrame-to-DataFrame transformations for use with ``DataFrame.transform``.

Parameter names indicate the expected input: ``records`` are raw source rows as returned by ``read_dataset``,
and ``outages`` are cleaned rows, either a stored silver snapshot or the output of ``cleaning.clean_outages``.
"""
