"""Column expressions shared by the models. All of them run inside the JVM."""
