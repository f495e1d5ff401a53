"""sentimap: sentiment analytics over discussion comments, built on Spark.

The package turns forum comments into punctuation-aware n-grams with native Spark
expressions, trains separate positive and negative stance classifiers with Spark ML,
scores a corpus and reports positive and negative shares by story, day, US state and
vote score.  Every public function takes and returns DataFrames or Columns, so Catalyst
plans the whole job.

Subpackages:

* ``functions`` -- column expressions (text cleaning, n-grams, keys, dates, shading);
* ``sources``   -- readers and writers for records, stages and reports;
* ``operators`` -- DataFrame operators (preparation, joins, features, models, reports);
* ``plans``     -- end-to-end jobs and the named queries built from the operators;
* ``streaming`` -- the same work kept current over arriving comments.
"""

__version__ = "0.1.0"
