"""DataFrame -> DataFrame operators over rides and messages."""
