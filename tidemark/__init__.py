"""tidemark: keyed event processing on Apache Spark.

Batch tables and streams share one set of operators: consecutive-event
streak alerts, event-time and count windows, watermarks and late rows,
per-key running aggregates and changelogs, JSON and message codecs, and
file/message sinks.  Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so that Catalyst plans the work and it scales out.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Ship this package's functions (pandas UDFs, stateful processors) to Python
# workers by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
