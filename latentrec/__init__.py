"""latentrec: collaborative filtering on explicit ratings, written as Spark jobs.

The package reads rating export lines and a film catalogue, trains and stores
ALS factor models, scores (user, film) pairs, ranks the best films for users
and the best users for films, titles the results, and maintains rating tables
from a live feed.  Every step is a DataFrame plan; Python only builds plans,
apart from small Arrow-batched helpers that solve tiny dense systems or rank
one tile of scores inside a task.
"""

__version__ = "0.1.0"
