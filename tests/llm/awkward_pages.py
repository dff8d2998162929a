"""Synthetic HTML pages modelled on real sites, with misleading or unknown classes and ids, and their main text."""

TITLE = "Harbour dredging to resume in spring"
P = [
    "The port authority will restart work on the outer channel in April, two years after storms filled it with silt.",
    "Fishing crews have had to wait for high water ever since, and three of the larger boats have moved up the coast.",
    "The contract covers about four hundred thousand cubic metres, most of which will be used to raise the salt marsh.",
    "Bird groups welcomed the plan but asked for a pause during the nesting season.",
    "Under the act of 1964, the authority must keep the channel open to a depth of five metres at all tides.",
    "Whether the marsh will hold the new material is less certain, and a survey is planned for each autumn.",
]
C = [
    "About time. My father fished out of this harbour for forty years and never saw it in such a state.",
    "Who is paying for all this? I cannot find the figure anywhere in the council papers.",
    "Thanks for the report, I will pass it on to the sailing club!",
]
H1 = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{p}</p>" for p in P[:4])
REST = f"<p>{P[4]}</p><p>{P[5]}</p>"
ARTICLE_LINES = [TITLE, *P[:4]]
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/x'>{name}</a></li>" for name in ("Front page", "Coast", "Tides")
    )
    + "</ul>"
)
TOP = f"<header><a href='/'>Coast Courier</a><nav>{LINKS}</nav></header>"
END = "<footer>© Coast Courier</footer>"
COMMENTS_HTML = "".join(f"<p>{c}</p>" for c in C)


def render_comments(template: str) -> str:
    return "".join(
        template.format(who=author, says=text)
        for author, text in zip(("Ana", "old salt", "Kim"), C, strict=True)
    )


KNOWN_EDGE_CASES = [
    *[
        (f"{TOP}<article class='post {name}'>{H1}{BODY}</article>{END}", ARTICLE_LINES)
        for name in ("has-comments", "category-legal", "tag-advertising")
    ],
    (
        f"{TOP}<article>{H1}{BODY}<section id=legal-background><h2>Legal background</h2><p>{P[4]}</p></section>"
        f"<section id=discussion><h2>Discussion</h2><p>{P[5]}</p></section></article>{END}",
        [*ARTICLE_LINES, "Legal background", P[4], "Discussion", P[5]],
    ),
    (
        f"{TOP}<main><article>{H1}{BODY}</article><div id=disqus_thread>{COMMENTS_HTML}</div></main>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<main>{H1}{BODY}<div id=disqus_thread><p>{C[0]}</p></div></main>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<div id=content>{H1}{BODY}<ol class=commentlist>{render_comments('<li><p>{says}')}</ol></div>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<article>{H1}{BODY}<div class=kommentare><h3>3 Kommentare</h3>"
        f"{render_comments('<div><b>{who}</b><p>{says}</p></div>')}</div></article>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<article>{H1}{BODY}<section id=comments><h2>Comments</h2>{COMMENTS_HTML}</section></article>{END}",
        ARTICLE_LINES,
    ),
    (
        f"<div class='page sidebar-left'>{TOP}<article class='post tag-social'><header class=entry-header>{H1}</header>"
        f"<div class=entry-content>{BODY}</div><footer class=entry-footer>{LINKS}</footer></article></div>",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<div class=c1>{H1}{''.join(f'<div class=txt-blk><p>{p}</p></div>' for p in P)}</div>"
        f"<div class=c2><h3>Elsewhere</h3>{LINKS}</div>{END}",
        [TITLE, *P],
    ),
]

OTHER_SITES = [
    (
        f"<div id=kopf>{LINKS}</div><div id=inhalt>{H1}{BODY}</div><div id=leserbriefe><h2>Leserbriefe</h2>"
        f"{render_comments('<div class=brief><h4>{who}</h4><p>{says}</p></div>')}</div><div id=fuss>Impressum</div>",
        ARTICLE_LINES,
    ),
    (
        f"<div class='flex min-h-screen'>{TOP}<main class='mx-auto max-w-3xl px-4'><h1 class='text-3xl font-bold'>"
        f"{TITLE}</h1><div class='mt-6 space-y-4'>{BODY}</div></main>{END}</div>",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<main><div class='node node--promoted node--view-mode-full'>{H1}<div class='field field--body'>{BODY}"
        f"</div></div><div class=livefyre>{render_comments('<div class=fyre-item><i>{who}</i><p>{says}</p></div>')}</div>"
        f"</main>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<div class=document><div class=body role=main><section id=harbour>{H1}{BODY}<section id=search-area>"
        f"<h2>Search area</h2>{REST}</section></section></div><div class=sphinxsidebar>{LINKS}</div></div>{END}",
        [*ARTICLE_LINES, "Search area", *P[4:]],
    ),
    (
        f"{TOP}<article class='hentry category-cookies tag-menu'>{H1}{BODY}<h2>You will need</h2>"
        f"<ul><li>two barges</li><li>one pump</li><li>a calm week</li></ul>{REST}</article>{END}",
        [
            *ARTICLE_LINES,
            "You will need",
            "two barges",
            "one pump",
            "a calm week",
            *P[4:],
        ],
    ),
    (
        f"<table><tr><td>{LINKS}</td><td>{H1}{BODY}</td></tr><tr><td colspan=2>Last updated 3 May</td></table>",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<div class='wrapper no-ads'><div class=story>{H1}<p>{P[0]}</p><div class=ad-slot>Advertisement</div>"
        f"<p>{P[1]}</p><aside><h3>Read next</h3>{LINKS}</aside><p>{P[2]}</p><p>{P[3]}</p></div></div>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<main><article>{H1}{BODY}</article><section class=reacties><h2>Reacties</h2><ul>"
        f"{render_comments('<li><span>{who}</span><p>{says}</p><a href=#r>Reageer</a></li>')}</ul></section></main>{END}",
        ARTICLE_LINES,
    ),
    (
        f"<div id=header><h1>Coast Courier</h1></div><div id=menu>{LINKS}</div><div class='post comments-open'>"
        f"<h2>{TITLE}</h2>{BODY}</div><div id=sidebar><h2>About me</h2><p>{C[0]}</p></div>",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<article>{H1}<section id=introduction><h2>1 Introduction</h2>{BODY}</section><section id=related-work>"
        f"<h2>2 Related work</h2>{REST}</section></article>{END}",
        [TITLE, "1 Introduction", *P[:4], "2 Related work", *P[4:]],
    ),
    (
        f"<div class=css-1x9f>{LINKS}</div><div class=css-k2p0><div class=css-77ab>{H1}</div><div class=css-q1zz>"
        f"{BODY}</div></div><div class=css-m3m3>{LINKS}<span>All rights reserved</span></div>",
        ARTICLE_LINES,
    ),
    (
        "<div id=onetrust-banner-sdk><p>We and our partners store data on your device to measure adverts.</p></div>"
        f"{TOP}<article class=share-enabled>{H1}{BODY}<blockquote><p>{P[4]}</p></blockquote></article>{END}",
        [*ARTICLE_LINES, P[4]],
    ),
    (
        f"<form id=aspnetForm><div id=ctl00_top>{LINKS}</div><div id=ctl00_body>{H1}{BODY}</div>"
        "<div id=ctl00_bottom><a href=/t>Terms</a> | <a href=/p>Privacy</a></div></form>",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<main><article>{H1}<div class=texte>{BODY}</div></article><div id=avis><h3>Vos avis</h3>"
        f"{render_comments('<article><header>{who}</header><p>{says}</p></article>')}</div></main>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<main class=below-header><article>{H1}{BODY}</article><div class=outbrain><h3>From the web</h3>"
        f"{render_comments('<div><a href=/o>{says}</a></div>')}</div></main>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<div class=mw-body>{H1}<div class=mw-parser-output>{BODY}<h2 id=Legal_status>Legal status</h2>{REST}"
        f"<div class=navbox>{LINKS}</div></div></div>{END}",
        [*ARTICLE_LINES, "Legal status", *P[4:]],
    ),
    (
        f"{TOP}<div class='article newsletter-issue'>{H1}<p>{P[0]}</p></div>{END}",
        [TITLE, P[0]],
    ),
    (
        f"{TOP}<article>{H1}<p class=lede>{P[0]}</p><div class=rich-text><p>{P[1]}</p><p>{P[2]}</p><p>{P[3]}</p></div>"
        f"<div class=sharedaddy>{LINKS}</div></article>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<div class=container><div class=row><div class=col-md-8>{H1}{BODY}<hr><div class=talkback>"
        f"{render_comments('<div class=media><h5>{who}</h5><div class=media-body>{says}</div></div>')}</div></div>"
        f"<div class=col-md-4><h4>Archive</h4>{LINKS}</div></div></div>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<article class=markdown-body>{H1}{BODY}<div class=highlight><pre>depth = tide + 5</pre></div>{REST}"
        f"</article><div class=giscus>{COMMENTS_HTML}</div>{END}",
        [*ARTICLE_LINES, "depth = tide + 5", *P[4:]],
    ),
    (
        f"{TOP}<main><article class='post-2041 type-post category-newsletter'>{H1}{BODY}</article></main>{END}",
        ARTICLE_LINES,
    ),
    (
        f"<div class=cabecera>{LINKS}</div><div class=noticia>{H1}<div class=cuerpo>{BODY}</div></div>"
        f"<div class=opiniones>{render_comments('<div class=op><strong>{who}</strong><p>{says}</p></div>')}</div>",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<main><div class=gh-canvas><header>{H1}</header><section class=gh-content>{BODY}</section></div>"
        f"<section class=gh-cta><h2>Sign up for more like this</h2><a href=/s>Subscribe</a></section></main>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<article>{H1}{BODY}<div id=social-impact><h3>Social impact</h3>{REST}</div></article>{END}",
        [*ARTICLE_LINES, "Social impact", *P[4:]],
    ),
    (
        f"{TOP}<div class=elementor-section><div class=elementor-widget>{H1}</div><div class=elementor-widget>{BODY}"
        f"</div></div>{END}",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<main><article>{H1}{BODY}</article><div id=remark42>"
        f"{render_comments('<section><a href=/u>{who}</a><time>2 May</time><div>{says}</div></section>')}</div></main>",
        ARTICLE_LINES,
    ),
    (
        f"<center><a href=/>Back to the index</a></center><hr>{H1}{BODY}<hr><address>Write to us</address>",
        ARTICLE_LINES,
    ),
    (
        f"{TOP}<div class='layout layout--with-aside'><article>{H1}{BODY}<table><tr><th>Year<th>Depth<tr><td>2020"
        f"<td>5 m</table>{REST}</article><aside><p>{C[1]}</p></aside></div>{END}",
        [*ARTICLE_LINES, "Year", "Depth", "2020", "5 m", *P[4:]],
    ),
    (
        f"{TOP}<article>{H1}<div class=zn-body>{''.join(f'<div class=zn-para>{p}</div>' for p in P)}</div></article>"
        f"<div class=mostread><h2>Most read</h2>{LINKS}</div>{END}",
        [TITLE, *P],
    ),
    (
        f"{TOP}<div id=primary>{H1}{BODY}<div id=komentarze><h3>Komentarze (3)</h3>"
        f"<dl>{render_comments('<dt>{who}<dd>{says}')}</dl></div></div>{END}",
        ARTICLE_LINES,
    ),
]
