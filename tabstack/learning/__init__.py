"""Binary classifiers, out-of-fold prediction and stacking, as ``pyspark.ml`` stages.

The learners only need sums over the data, so Spark first aggregates the rows into label counts
per feature pattern (:mod:`.counts`). Training then iterates over those counts instead of the
rows (:mod:`.passes`), and scoring joins one score per pattern back to the rows (:mod:`.scoring`).
"""
