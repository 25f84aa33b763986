"""Sequential reference implementations of the jobs, used as test oracles. They share no code with the library."""
