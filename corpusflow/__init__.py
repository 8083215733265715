"""corpusflow: a Spark-native text store with content ids, deferred embeddings,
cosine retrieval and reports over the log of embedding tasks.

Every operator is a function from DataFrames to DataFrames, so it composes with
``df.transform`` and lets Catalyst plan the whole job. Job entry points that
read a folder of tables live in :mod:`corpusflow.plans`.
"""

__all__ = ["schema"]
