"""risklens: Spark jobs that clean, link, score and report on publicly funded works.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
sinks), ``operators`` (DataFrame operators), ``plans`` (the jobs, each a
function of a session and a data folder) and ``streaming`` (incremental and
streaming jobs). Scores are review aids, never findings of wrongdoing.
"""

__version__ = "0.1.0"
