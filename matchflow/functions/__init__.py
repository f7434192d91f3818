"""Column expressions that run entirely in the JVM and tolerate malformed input."""
