"""Jobs that run a streaming query and return its output table.

Each takes a ``feed``, which defaults to draining the topic copies stored in the data folder.
When rerun with the same ``output``, a job resumes from its checkpoint and reads only new messages.
"""
