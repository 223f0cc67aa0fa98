"""Errors that stop a job before its output becomes visible."""


class OutputValidationError(RuntimeError):
    """Output did not pass a privacy or reconciliation check and was not published."""


class EncryptionKeyError(OutputValidationError):
    """An attempt was made to read, write or erase encrypted data without the required key."""
