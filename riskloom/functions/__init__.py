"""Spark SQL expression builders.

These take and return SQL strings rather than ``Column`` objects. A feature table has hundreds of
expressions, and a string needs one Py4J call whereas a ``Column`` needs several per operator.
"""
