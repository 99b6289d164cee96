"""Column expressions. All run in the JVM except the NumPy-based helpers in ``vectors``."""
