"""triagekit: weak-label text triage on Apache Spark.

The library turns a raw corpus of free-text abstracts into weak labels from a
teacher model, exact stratified splits, a TF-IDF classifier, a release verdict
and traffic reports for the served model.  Every operator is a function from
DataFrames to DataFrames built on the DataFrame API, Spark ML and Structured
Streaming, so the same code runs on a laptop and on a cluster.

Subpackages:

* ``functions``  column expressions shared by the operators (stripping,
  tokens, triage rules, seeded ordering).
* ``sources``    declared schemas, readers and writers for the tables.
* ``operators``  the batch operators: corpus preparation, profiling,
  labelling, features and models, evaluation, traffic reports.
* ``plans``      whole jobs composed from operators, and the named reports
  that read a folder of tables.
* ``streaming``  the Structured Streaming jobs.
"""

__version__ = "0.1.0"
