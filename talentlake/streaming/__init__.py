"""Structured Streaming jobs that consume the repository events topic.

Every job takes `every`, a trigger interval such as "30 seconds". If it is omitted, the job processes all
available data and stops. A job restarted with the same directory resumes from its checkpoint.
"""
