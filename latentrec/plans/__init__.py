"""End-to-end jobs over a data folder, one function per job.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``rating_lines``, ``item_lines``, ``rating_feed``, ``user_vectors``,
``item_vectors``, ``rec_requests``, ``score_pairs`` as Parquet) and returns
its result as a DataFrame.  Jobs that write (stored models, reports,
checkpoints, streaming state) write below a fresh folder of the session's
shared checkpoint folder.
"""
