"""Jobs: each reads input tables from a folder and returns its result DataFrame.

A job that writes a sink writes under a fresh folder inside the session's
shared checkpoint folder and returns what it wrote, read back.
"""
