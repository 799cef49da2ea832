"""Jobs that execute plans and write the results to files and tables.

Each job writes to its own subdirectories of ``output_dir`` and returns the output read back from storage.
"""
