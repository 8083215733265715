"""Work-item payloads: ``{"id", "meta": {...}, "repository"}`` as JSON text.

One Arrow-batched UDF, :func:`payload_details`, decides for every job whether a
text is JSON, and reads it once. Spark's own JSON functions accept text after the
end of a value and refuse repeated keys, so they can't tell.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow import schema as S
from corpusflow.session import ship_package

NONE, MALFORMED, NOT_OBJECT, OK = "none", "malformed", "not_object", "ok"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def work_item_payload(id_col: Column | str, repository: str = S.CORPUS_REPOSITORY) -> Column:
    """The payload of an embedding work item for one corpus row."""
    c = _c(id_col)
    return F.struct(
        c.alias("id"),
        F.create_map(F.lit("track_id"), c).alias("meta"),
        F.lit(repository).alias("repository"),
    ).cast(S.PAYLOAD)


def canonical_json(obj) -> str:
    """Sorted-key JSON text with the standard separators and ASCII escapes."""
    return json.dumps(obj, sort_keys=True, ensure_ascii=True, separators=(", ", ": "))


_DETAILS = T.StructType(
    [
        T.StructField("payload_status", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("repository", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("payload_json", T.StringType()),
        T.StructField("meta", T.MapType(T.StringType(), T.StringType())),
    ]
)


def _storable(text: str) -> str:
    """``text`` with half surrogate pairs, which JSON can escape but UTF-8 can't hold, as U+FFFD."""
    return text if text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _as_text(value):
    if value is None or isinstance(value, str):
        return value and _storable(value)
    return _storable(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def _no_json(constant: str):
    """Reject NaN and infinities, which Python reads but JSON does not have."""
    raise ValueError(constant)


def _details(text):
    if text is None or text == "":
        return (NONE,) + (None,) * 5
    try:
        obj = json.loads(text, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return (MALFORMED,) + (None,) * 5
    if not isinstance(obj, dict):
        return (NOT_OBJECT,) + (None,) * 5
    doc_id = obj.get("id")
    meta = obj.get("meta")
    meta = {_storable(k): _as_text(v) for k, v in meta.items()} if isinstance(meta, dict) else None
    return (
        OK,
        _storable(doc_id) if isinstance(doc_id, str) else None,
        _as_text(obj.get("repository")),
        meta.get("track_id") if meta else None,
        canonical_json(obj),
        meta,
    )


def payload_details(col: Column | str) -> Column:
    """``struct<payload_status, doc_id, repository, track_id, payload_json, meta>`` per payload text.

    ``payload_status`` is 'none' (null or empty), 'malformed' (not JSON),
    'not_object' or 'ok'; the other fields are null unless it is 'ok'. ``doc_id``
    is the id if it is a string. Select the column under a name before using its
    fields: it is marked non-deterministic, so that Spark reads each payload once.
    """

    ship_package()

    @F.pandas_udf(_DETAILS)
    def _decode(texts: pd.Series) -> pd.DataFrame:
        rows = [_details(t if isinstance(t, str) else None) for t in texts]
        return pd.DataFrame(rows, columns=[f.name for f in _DETAILS.fields])

    return _decode.asNondeterministic()(_c(col))


def payload_struct(details: Column) -> Column:
    """``struct<id, meta map<string,string>, repository>`` from :func:`payload_details`; null unless 'ok'."""
    fields = F.struct(details["doc_id"].alias("id"), details["meta"].alias("meta"), details["repository"].alias("repository"))
    return F.when(details["payload_status"] == OK, fields).cast(S.PAYLOAD)
