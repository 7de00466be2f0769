"""Jobs over the event tables: each function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns its result DataFrame.  ``*_SQL`` constants state the same result in
plain SQL over views named after the tables; the test-suite compares the two."""
