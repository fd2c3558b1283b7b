"""Write text output as directories of numbered part files, which later runs replace in place.

Spark's overwrite mode deletes the directory before writing. Here, existing part files are kept until all new ones
are staged, then overwritten; any surplus files are truncated. A progress marker makes this library's readers
reject the directory until the last file is in place.
"""

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stargauge.files import Location
from stargauge.session import run_in_parallel
from stargauge.sources.lines import PROGRESS_MARKER
from stargauge.workspace import create_scratch_dir, scratch_scope

# Write IDs verbatim, with no quoting, escaping or trimming, even if empty. Spark also quotes values that contain the
# quote character or start with the comment character, so both are set to line breaks, which IDs cannot contain.
_UNQUOTED_CSV_OPTIONS = {
    "quote": "\r",
    "comment": "\n",
    "escapeQuotes": False,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# File moves are I/O-bound (a full copy on object stores), so run many concurrently.
_MAX_CONCURRENT_MOVES = 64


@dataclass(frozen=True)
class TextOutput:
    """An output directory of JSON Lines files, or of unquoted CSV files if ``header`` is set.

    Each CSV part file includes the header. This library's readers skip every header, so files can be concatenated.
    """

    spark: SparkSession
    path: str
    header: tuple[str, ...] | None = None

    def require_replaceable(self) -> None:
        """Raise if the path contains anything but previous output of this kind, e.g. input passed by mistake."""
        output_dir = Location(self.spark, self.path)
        visible_paths = output_dir.glob("[!_.]*")
        only_part_files = all(
            re.search(rf"/part-\d{{7,}}\.{self._extension}$", path)
            for path in visible_paths
        )
        if (
            output_dir.is_file()
            or not only_part_files
            or (visible_paths and not self._wrote(visible_paths[0]))
        ):
            raise FileExistsError(
                f"{self.path} holds something other than an earlier output of this kind."
            )

    def stage(self, df: DataFrame) -> list[str]:
        """Sort by ``line_no``, drop it and write to a hidden staging directory. Return the part files in order."""
        staging_dir = create_scratch_dir(self.spark, hidden_in=self.path)
        sorted_df = df.orderBy("line_no").drop("line_no")
        if self.header:
            sorted_df.toDF(*self.header).write.options(**_UNQUOTED_CSV_OPTIONS).csv(
                staging_dir, mode="append", header=True
            )
        else:
            sorted_df.write.json(staging_dir, mode="append")
        # Spark's part numbers can exceed their zero padding, so sort shorter names first.
        return sorted(Location(self.spark, staging_dir).glob("part-*"), key=len)

    def publish(self, staged_paths: list[str]) -> None:
        """Replace the existing part files with the staged ones and truncate any surplus files."""
        output_dir = Location(self.spark, self.path)
        staged_by_name = {
            f"part-{index:07d}.{self._extension}": path
            for index, path in enumerate(staged_paths)
        }
        existing_names = [path.rpartition("/")[2] for path in output_dir.glob("part-*")]

        def replace_part(name: str) -> None:
            if name in staged_by_name:
                output_dir.at(staged_by_name[name]).publish_as(f"{self.path}/{name}")
            else:
                output_dir.at(f"{self.path}/{name}").write_empty()

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(replace_part, sorted({*staged_by_name, *existing_names})))

    @property
    def note(self) -> Location:
        """The progress marker that signals an incomplete write to readers."""
        return Location(self.spark, f"{self.path}/{PROGRESS_MARKER}")

    @property
    def _extension(self) -> str:
        return "csv" if self.header else "json"

    def _wrote(self, first_part: str) -> bool:
        if self.header:
            return self.spark.read.text(first_part).first() == (",".join(self.header),)
        return self.note.is_file()


def replace_outputs(outputs: Mapping[TextOutput, DataFrame]) -> None:
    """Replace outputs as a unit, so this library's readers never mix old and new data, even if the job fails."""
    spark = next(iter(outputs)).spark
    for output in outputs:
        output.require_replaceable()
    with scratch_scope():
        staged_outputs = run_in_parallel(
            spark, *[partial(output.stage, df) for output, df in outputs.items()]
        )
        for output in outputs:
            output.note.write_text("The parts in this folder are being replaced.\n")
        for output, staged_paths in zip(outputs, staged_outputs, strict=True):
            output.publish(staged_paths)
    for output in outputs:
        output.note.write_empty()
