"""Exception types that callers can handle separately."""


class FeedhouseError(Exception):
    """Base class for all errors this library raises intentionally."""


class EmptyFeedError(FeedhouseError):
    """A load required rows but found none. The stored data is unchanged."""


class WarehouseNotBuiltError(FeedhouseError):
    """A table was requested before any build had published it."""


class QualityGateError(FeedhouseError):
    """Rows in a gated update failed a data quality check. Nothing was published."""


class ReleaseConflictError(FeedhouseError):
    """A concurrent job published the feed during this update. The update can be retried."""


class NotFoundError(FeedhouseError, LookupError):
    """The requested ticker, city or release was not found."""


class InvalidRequestError(FeedhouseError, ValueError):
    """A read request is invalid, e.g. it has a negative limit or SQL that writes data."""


class JobFailedError(FeedhouseError):
    """A job in a scheduled run failed permanently. The failure has been recorded."""


class ForeignStreamError(FeedhouseError):
    """A stream's target table was written by a stream with a different checkpoint."""
