"""tunelake: audio features, track clustering and recommendations as Spark jobs.

The package is organised by role:

* ``sources``   - readers and writers: audio file listings, the feature store,
  interchange CSV files and the play topic.
* ``functions`` - column expressions (parsing rules) and the per-clip
  signal-processing kernels used inside Arrow-batched tasks.
* ``operators`` - DataFrame -> DataFrame building blocks: feature validation,
  scaling, principal components, k-means, silhouette, recommendations and
  listener-table updates.
* ``plans``     - end-to-end jobs that read tables from a folder, run the
  operators and write their outputs.
* ``streaming`` - Structured Streaming consumers of the play topic and of
  sign-up requests.
"""

__version__ = "0.1.0"
