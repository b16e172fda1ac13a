"""Validate downloaded chart icons and attach them to their charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, when

from chartroom.formats.images import read_image_header
from chartroom.functions.cells import convert_with_errors
from chartroom.functions.text import is_blank
from chartroom.scaling.keyed import skew_safe_join
from chartroom.sources.indexes import fetch_succeeded

# Side length, in pixels, of the square bounding box that icons are displayed in.
ICON_BOX = 160

_IMAGE_HEADER_TYPE = "struct<media_type: string, width: int, height: int>"


def check_icons(charts: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return one row per successfully fetched chart icon URL, validating shared URLs only once.

    ``outcome`` is 'svg' if the content type declares it, 'image' if the header parses, and otherwise 'not_image'.
    """
    icon_urls = (
        charts.where(col("icon") != "").select(col("icon").alias("url")).distinct()
    )
    icons = (
        downloads.where(fetch_succeeded() & col("content").isNotNull())
        .join(icon_urls, "url", "left_semi")
        .withColumn(
            "is_svg", coalesce(col("content_type").contains("image/svg"), lit(False))
        )
    )
    raster_content = when(~col("is_svg"), col("content"))
    outcome = (
        when(col("is_svg"), "svg")
        .when(col("header").isNotNull(), "image")
        .otherwise("not_image")
    )
    return icons.withColumn(
        "header",
        convert_with_errors(read_image_header, _IMAGE_HEADER_TYPE, raster_content)[
            "value"
        ],
    ).select(
        col("url").alias("icon"),
        outcome.alias("outcome"),
        "header.width",
        "header.height",
        coalesce("header.media_type", "content_type").alias("media_type"),
        "content",
    )


def attach_icons(charts: DataFrame, icons: DataFrame) -> DataFrame:
    """Attach each valid icon to its charts; other charts keep their existing icon.

    Adds ``outcome`` and, for raster images, ``width``, ``height``, ``fit_width`` and ``fit_height``.
    """
    is_valid = col("outcome").isin("svg", "image")
    unchecked_reason = when(is_blank("icon"), "no_icon").otherwise("fetch_failed")
    updates = {
        "raw_icon": when(is_valid, col("content")).otherwise(col("raw_icon")),
        "icon_content_type": when(is_valid, col("media_type")).otherwise(
            col("icon_content_type")
        ),
        "outcome": coalesce("outcome", unchecked_reason),
        "fit_width": scale_to_fit("width"),
        "fit_height": scale_to_fit("height"),
    }
    return (
        skew_safe_join(charts, icons, ["icon"])
        .withColumns(updates)
        .select(
            *charts.columns, "outcome", "width", "height", "fit_width", "fit_height"
        )
    )


def scale_to_fit(dimension: str) -> Column:
    """Return the ``width`` or ``height`` of an image scaled to fit the icon box, without upscaling."""
    longest_side = greatest("width", "height", lit(ICON_BOX))
    scaled = floor(col(dimension).cast("bigint") * ICON_BOX / longest_side).cast("int")
    return when(scaled == 0, 1).otherwise(scaled)
