"""Road-sensor speed analytics on Spark.

Cleans speed readings from bulk exports and landed feed files, loads them
incrementally, builds the road-link dimension with decoded geometry and
lengths, classifies live congestion against each link's history for the same
weekday and hour, removes outliers, summarises speeds by calendar period and
forecasts hourly speeds. Every operator is a DataFrame-in, DataFrame-out
function that works on all links at once.

Subpackages:

* ``functions`` - Column expressions (parsing, calendar, polyline, geodesy).
* ``sources`` - table, file, stream and database readers and writers.
* ``operators`` - DataFrame operators grouped by pipeline.
* ``plans`` - whole jobs that read named tables from a folder.
* ``streaming`` - Structured Streaming jobs over landed feed files.
"""

__version__ = "0.1.0"
