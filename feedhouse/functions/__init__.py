"""Column expressions that use only Spark built-in functions and run inside the JVM.

Each step in building a Column is a JVM call. Large expressions that streams would rebuild for every
micro-batch are therefore cached, here and elsewhere. This is safe because Columns are immutable.
"""
