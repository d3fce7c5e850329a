"""henhouse: Spark jobs for poultry feeding-trial records.

The library turns hand-entered trial records (pen lists, pen-period
measurements, death logs, individual weighings, protocol grids and entry
sheets) into growth-performance tables, SEND-style study domains and a
reporting model. Every operator is a lazy DataFrame transformation over all
studies at once; the study id is part of every key, so no loop over files,
studies or pens remains.
"""

__all__ = ["session"]
