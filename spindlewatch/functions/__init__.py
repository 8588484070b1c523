"""Row-level column expressions evaluated in the JVM.

Building an expression takes several JVM calls per operator, so static expressions are built once and cached.
"""
