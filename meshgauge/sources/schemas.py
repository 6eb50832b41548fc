"""The declared schema of an optimizer record, and the subset of it that is staged."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from meshgauge.functions.times import SLOT_COLUMNS

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_BOOLEAN = BooleanType()


def _struct(*string_fields: str, **typed_fields: DataType) -> StructType:
    fields = {**dict.fromkeys(string_fields, _STRING), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The optimizer's JSON schema. Keys are case-sensitive. Numeric fields are declared as strings
# because the optimizer also writes values such as "auto" and "n/a" to them.
_RADIOS = ArrayType(
    _struct(
        "channel",
        "channelWidth",
        "freqBand",
        "parentId",
        "parentVapType",
        "region",
        vaps=_STRING_ARRAY,
    )
)
_NODE_STRING_FIELDS = ("id", "model", "firmwareVersion", "connectionState")
_CURRENT_NODE = _struct(*_NODE_STRING_FIELDS, isGateway=_BOOLEAN, wifiConfig=_RADIOS)
_PROPOSED_NODE = _struct(
    *_NODE_STRING_FIELDS, "nickname", isGateway=_BOOLEAN, wifiConfig=_RADIOS
)
_PROFILE = _struct(
    "profile",
    "region",
    features=_struct(
        "partnerId",
        "dfsMode",
        "configuredDfsMode",
        "hopPenalty",
        powerManagement=_struct("mode", "targetMode", nodes=_STRING_ARRAY),
        excludeChannel13=_BOOLEAN,
        hasSplitSsid=_BOOLEAN,
        nonDfsClientPresent=_BOOLEAN,
        prefer160Mhz=_BOOLEAN,
        preferMultiple5gHomeVaps=_BOOLEAN,
    ),
)
_CLUSTER = _struct(
    "solver_version",
    "app_version",
    "timestamp",
    ap_list=_STRING_ARRAY,
    solver_runtime=_STRING_ARRAY,
    solver_status=_STRING_ARRAY,
    solver_mipgap=_STRING_ARRAY,
    solver_objvalue=_STRING_ARRAY,
)
_INFO_STRING_FIELDS = (
    "baseline",
    "optimization_time_since_created",
    "optimizer_e2e_runtime",
)
_RADAR_ENTRY = _struct(
    "nodeId",
    "freqBand",
    "channel",
    "state",
    "cacFailureCount",
    "radarsPerHour",
    "radarsPerHourDecayed",
    "radarRateUpdatedAt",
)
_UNSTAGED_SCHEMA = _struct(
    "chaingains",
    "chanUtilizations",
    "channelGainsOut",
    "cliDlRates",
    "edgesFixed",
    "estimatedPhyRate",
    "observedPhyrate",
    "model",
    "nickname",
    "origRequest",
    "orphanNodes",
    "planGain",
    "predictions",
    "solverProgress",
    "stats",
    "temporaryTopology",
    "topologyRelDiff",
    gatewayNodes=_STRING_ARRAY,
    wifiConfig=_RADIOS,
)

# The columns that identify the source file of a staged row.
FILE_COLUMNS = (*SLOT_COLUMNS, "filename")


@dataclass(frozen=True)
class RecordLayout:
    """Configures which fields of a record are parsed.

    Attributes:
        clusters: The maximum number of solver clusters to read; any others are dropped.
        extra_keys: Declared keys to keep in addition to the twelve that are always staged.
    """

    clusters: int = 10
    extra_keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.clusters < 1:
            raise ValueError("a record layout needs at least one cluster")
        if unknown_keys := set(self.extra_keys) - set(_UNSTAGED_SCHEMA.names):
            raise ValueError(
                f"not among the optional declared keys: {sorted(unknown_keys)}"
            )

    def covering(self, schema: StructType) -> RecordLayout:
        """Return this layout extended with any extra clusters and keys in a staging schema."""
        cluster_ids = re.findall(
            r"\bcluster_(\d+)\b", " ".join(schema["info"].dataType.names)
        )
        columns = {name.lower() for name in (*schema.names, *self.extra_keys)}
        return RecordLayout(
            max([self.clusters, *(int(cluster_id) + 1 for cluster_id in cluster_ids)]),
            tuple(key for key in _UNSTAGED_SCHEMA.names if key.lower() in columns),
        )

    @property
    def info_schema(self) -> StructType:
        return _struct(
            *_INFO_STRING_FIELDS,
            **{f"cluster_{i}": _CLUSTER for i in range(self.clusters)},
        )

    @property
    def json_schema(self) -> StructType:
        """The schema used to parse records, with keys in their original JSON casing."""
        return _struct(
            id=_STRING,
            createdAt=_STRING,
            status=_STRING,
            nodes=MapType(_STRING, _STRING),
            topology=ArrayType(_CURRENT_NODE),
            optimizationType=_STRING,
            optimizedTopology=ArrayType(_PROPOSED_NODE),
            locationProfile=_PROFILE,
            triggers=_STRING_ARRAY,
            info=self.info_schema,
            nol=ArrayType(_RADAR_ENTRY),
            locationId=_STRING,
            **{key: _UNSTAGED_SCHEMA[key].dataType for key in self.extra_keys},
        )

    @property
    def staging_schema(self) -> StructType:
        """The staging table schema: lowercase JSON keys, then the slot columns and file name."""
        record_fields = {
            field.name.lower(): field.dataType for field in self.json_schema
        }
        return _struct(**record_fields, **dict.fromkeys(FILE_COLUMNS, _STRING))


STAGED_LAYOUT = RecordLayout()
DECLARED_LAYOUT = RecordLayout(extra_keys=tuple(_UNSTAGED_SCHEMA.names))
