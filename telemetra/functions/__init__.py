"""Column-expression helpers: everything here returns a pyspark Column and runs inside the JVM."""
