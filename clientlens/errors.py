"""Exceptions for user-fixable failures, which the CLI reports without a traceback."""


class JobError(Exception):
    """A job could not complete, or its result met a configured failure condition."""


class SettingError(JobError):
    """A setting is missing or invalid."""


class InputError(JobError):
    """An input is missing or does not have the expected structure."""


class LoadError(JobError):
    """A stored table does not match the data loaded into it."""
