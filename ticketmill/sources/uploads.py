"""Filters for the upload archive, where a later upload supersedes earlier ones with the same object key."""

from pyspark.sql import DataFrame

from ticketmill.functions.object_keys import RAW_PREFIX, in_zone
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.versions import last_per_key
from ticketmill.schema import UPLOAD_ORDER


def zone_uploads(uploads: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return all uploads under the prefix, including superseded ones."""
    return uploads.where(in_zone(prefix))


def replaced_uploads(uploads: DataFrame) -> DataFrame:
    """The `upload_id` of every upload whose key was written again. Reads no content."""
    metadata = uploads.select("object_key", *UPLOAD_ORDER)
    latest_uploads = last_per_key(metadata, ["object_key"], UPLOAD_ORDER)
    return metadata.select("upload_id").join(latest_uploads, "upload_id", "left_anti")


def current_uploads(uploads: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return the latest upload for each object key under the prefix.

    Few uploads are superseded, so an anti join against them usually avoids shuffling the content.
    """
    uploads_in_zone = zone_uploads(uploads, prefix)
    return join_lookup(
        uploads_in_zone, replaced_uploads(uploads_in_zone), ["upload_id"], "left_anti"
    )
