"""tabletext: text, key/value, people, student, wide-column and text-model jobs on Spark.

Every job is a function that composes DataFrame and Spark SQL expressions, so
Catalyst plans the work and executors run it; nothing passes through Python
rows except where a documented helper needs it.
"""

__version__ = "0.1.0"
