"""Declared schemas of the store's tables and the shared constants they imply."""

from pyspark.sql import types as T

# Length of every stored vector once the store has a declared size.
DECLARED_DIM = 64

# Name under which corpus rows are addressed in work-item payloads.
CORPUS_REPOSITORY = "raw_inputs"

# Handler that embeds corpus texts; part of every derived task id.
EMBED_HANDLER = "embed_raw_input"

CORPUS_COLUMNS = ["id", "text", "created", "embedding", "task_id"]

VECTOR = T.ArrayType(T.FloatType())

CORPUS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("embedding", VECTOR),
        T.StructField("task_id", T.StringType()),
    ]
)

TEXT_INPUTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CORPUS_PATCHES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("text", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("embedding", VECTOR),
        T.StructField("task_id", T.StringType()),
    ]
)

TASKS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("root_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("producer", T.StringType()),
        T.StructField("handler", T.StringType()),
        T.StructField("payload_ref", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("last_error", T.StringType()),
        T.StructField("queue_ref", T.StringType()),
        T.StructField("reservation_ref", T.StringType()),
    ]
)

TRANSITIONS = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("reservation_ref", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

ENVELOPES = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("root_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("plugin_id", T.StringType()),
        T.StructField("hook", T.StringType()),
        T.StructField("payload_ref", T.StringType()),
        T.StructField("queue_ref", T.StringType()),
        T.StructField("available_at", T.StringType()),
    ]
)

QUERY_TEXTS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("asked_at", T.TimestampNTZType()),
    ]
)

EMBEDDER_VECTORS = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("embedding", VECTOR),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("meta", T.MapType(T.StringType(), T.StringType())),
        T.StructField("repository", T.StringType()),
    ]
)

TABLES = {
    "text_inputs": TEXT_INPUTS,
    "corpus_rows": CORPUS,
    "corpus_patches": CORPUS_PATCHES,
    "embed_tasks": TASKS,
    "task_transitions": TRANSITIONS,
    "task_envelopes": ENVELOPES,
    "query_texts": QUERY_TEXTS,
    "embedder_vectors": EMBEDDER_VECTORS,
}
