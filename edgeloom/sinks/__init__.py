"""Writers for bundles and graph interchange formats.

By default, each output is a directory of ordered part files written in parallel. ``single_file=True``
produces standalone files for tools that require them, at the cost of a final serial merge.
"""
