SELECT year,
  month,
  day,
  hour,
  minute,
  baseinfo.src_id AS src_id,
  baseinfo.own_entity AS own_entity,
  baseinfo.ifindex AS ifindex,
  baseinfo.ifspeed AS ifspeed,
  sampleinfo.eventtime AS eventtime,
  sampleinfo.num_samples AS num_samples,
  basemeasure.ingt50 AS ingt50,
  basemeasure.ingt75 AS ingt75,
  basemeasure.ingt90 AS ingt90,
  basemeasure.outgt50 AS outgt50,
  basemeasure.outgt75 AS outgt75,
  basemeasure.outgt90 AS outgt90,
  details.maxin AS maxin,
  details.maxout AS maxout,
  details.pin AS pin,
  details.pout AS pout,
  details.avgin AS avgin,
  details.avgout AS avgout,
  details.maxinerr AS maxinerr,
  details.maxouterr AS maxouterr,
  details.maxindis AS maxindis,
  details.maxoutdis AS maxoutdis,
  details.avginerr AS avginerr,
  details.avgouterr AS avgouterr,
  details.avgindis AS avgindis,
  details.avgoutdis AS avgoutdis,
  details.maxinoctrate AS maxinoctrate,
  details.maxoutoctrate AS maxoutoctrate,
  details.pinoctrate AS pinoctrate,
  details.poutoctrate AS poutoctrate,
  details.avginoctrate AS avginoctrate,
  details.avgoutoctrate AS avgoutoctrate
FROM interface_summaries
WHERE baseinfo.src_id = '1'
