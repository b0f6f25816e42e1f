"""motorlake: Spark-native analytics for a direct motor insurer.

Lazy ``DataFrame -> DataFrame`` operators for premium and claims accounting,
quote-funnel and underwriting-rule reporting, conversion-lag modelling,
market price positioning with nearest-neighbour matching, fraud triage and
document compliance.  Sub-packages:

* ``sources``   -- declared table schemas, readers and writers
* ``functions`` -- reusable column expressions (null-safe flags, bands, dates)
* ``operators`` -- the domain operators, one module per subject
* ``plans``     -- named end-to-end reports and jobs over a folder of tables
* ``streaming`` -- incremental versions of three jobs on Structured Streaming
"""

__version__ = "0.3.0"
