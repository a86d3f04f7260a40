"""Locating invalid UTF-8 in raw bytes.

Spark repairs invalid UTF-8 inside the JVM (``make_valid_utf8``) but does not say where
the bad bytes were. ``utf8_faults`` reports, for files already known to be invalid, how
many maximal invalid sequences they hold and where the first one starts. It runs as an
Arrow-batched pandas UDF and only on the invalid files, which the JVM selects first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_faults(content: Column) -> Column:
    """Struct (n_bad, first_bad_offset) per value: maximal invalid UTF-8 sequences
    (each decodes to one U+FFFD) and the byte offset where the first begins."""

    # Built in a closure so the function is shipped to executors by value.
    def faults(values):
        import codecs

        import pandas as pd

        starts: list[int] = []

        def note(err):
            starts.append(err.start)
            return ("�", err.end)

        codecs.register_error("quire-note-fault", note)
        found = []
        for value in values:
            starts.clear()
            if value is None:
                found.append((0, None))
                continue
            bytes(value).decode("utf-8", errors="quire-note-fault")
            found.append((len(starts), starts[0] if starts else None))
        return pd.DataFrame(found, columns=["n_bad", "first_bad_offset"]).astype(
            {"n_bad": "int64", "first_bad_offset": "Int64"}
        )

    import pandas as pd

    faults.__annotations__ = {"values": pd.Series, "return": pd.DataFrame}
    udf = F.pandas_udf(faults, "n_bad bigint, first_bad_offset bigint")
    return udf(content)
