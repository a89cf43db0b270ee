"""quillspark: catalogue, text and linear-model analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``  -- column expressions (tokenising, tag splitting, hashing).
* ``operators``  -- DataFrame -> DataFrame building blocks (versions, tags, TF-IDF, splits).
* ``sources``    -- readers and writers (CSV, raw catalogue lines, catalog tables).
* ``ml``         -- linear models: gradients, descent solvers, a Spark ML estimator.
* ``plans``      -- end-to-end jobs over named tables, each taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
