"""Single-machine reference implementations of the jobs that cannot be expressed in SQL.

They share no code with the library. Each is named after its job and loops over full tables to yield the expected rows.
"""
