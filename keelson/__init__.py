"""keelson: Spark jobs for order loading, backup auditing and task request processing.

Every operator is a DataFrame-in, DataFrame-out function, so jobs are plain
compositions that Catalyst can optimize end to end. Reading and writing files
happens only in :mod:`keelson.sources`; the jobs that run over a folder of
tables live in :mod:`keelson.plans`, and the continuous versions in
:mod:`keelson.streaming`.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
