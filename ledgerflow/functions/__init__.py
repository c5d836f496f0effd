"""Column expressions that use only built-in Spark functions and run inside the JVM.

Building an expression takes a few JVM calls per node, which adds up to about a second for a whole
record type. Expressions are session-independent, so the largest are built once and cached.
"""
